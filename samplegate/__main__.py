from samplegate.cli import main

raise SystemExit(main())
