"""Writers for versioned job outputs, CSV reports and files that require a specific name."""
