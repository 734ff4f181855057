"""DataFrame operators: staging, marts, checks and analytic reports."""
