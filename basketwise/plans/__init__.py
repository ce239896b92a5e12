"""Multi-step jobs: loading, refreshing layers, publishing marts and exports."""
