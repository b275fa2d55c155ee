"""Reading the trip source and the partitioned dataset, writing and registering it."""
