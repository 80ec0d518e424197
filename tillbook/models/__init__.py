"""Customer, product and invoice models, all trained on the full dataset with Spark."""
