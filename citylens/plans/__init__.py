"""Report panels and analytic jobs, each a lazy DataFrame over the source tables."""
