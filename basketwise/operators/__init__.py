"""DataFrame-in, DataFrame-out operators over the raw and clean layers."""
