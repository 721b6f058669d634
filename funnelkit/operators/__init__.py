"""DataFrame-to-DataFrame operators: star tables, checks, the session hub, reports."""
