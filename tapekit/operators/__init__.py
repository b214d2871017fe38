"""Read-only transforms over the lending data set."""
