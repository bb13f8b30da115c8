"""Machine learning models that complement rule-based matching. Training and inference run on Spark."""
