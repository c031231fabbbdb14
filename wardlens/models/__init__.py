"""Models. All row scans run on executors; the driver collects only statistics and parameters."""
