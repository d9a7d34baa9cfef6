"""Convert dated extracts with mapping sheets and reconcile them with a legacy platform's output, on Spark."""
