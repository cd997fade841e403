"""Business reports: transformations of the cleaned views, with entry points in `queries`."""
