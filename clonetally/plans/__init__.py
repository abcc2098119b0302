"""End-to-end jobs that compose operators from input to published output."""
