"""DataFrame-to-DataFrame operators: staging, marts, reports, increments, reshaping and checks."""
