"""DataFrame -> DataFrame operators: staging, marts, demand, sales, purchasing, staffing."""
