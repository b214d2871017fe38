"""Reading the data set and writing the warehouse tables the jobs maintain."""
