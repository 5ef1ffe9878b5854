"""Reports and pipelines composed from the operators, one module per workload."""
