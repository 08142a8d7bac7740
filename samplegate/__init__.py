"""Quality control, ID reconciliation and publishing of research sample manifests on Spark."""
