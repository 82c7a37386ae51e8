"""Training configurations: validation, resolution, grids and comparison."""
