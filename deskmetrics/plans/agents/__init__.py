"""Jobs that report on agent workload, roles and collaboration."""
