"""Jobs and entry points that read from the warehouse, apply operators, write results and record each run."""
