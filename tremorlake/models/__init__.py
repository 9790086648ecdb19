"""Models trained on the catalog. Only the fitted parameters leave the cluster."""
