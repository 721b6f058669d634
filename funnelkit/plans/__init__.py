"""Multi-step jobs: star build, dashboard refresh, end-to-end refresh, named queries."""
