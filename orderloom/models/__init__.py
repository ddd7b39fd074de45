"""Machine learning models for order data, trained on the cluster using historical rows only."""
