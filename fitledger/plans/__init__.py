"""End-to-end jobs that read data, train, track and publish."""
