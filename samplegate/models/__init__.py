"""Models fitted on the master sheet and applied to new data. They give curators hints and never reject data."""
