"""Training, validation and blending of download prediction models on MLlib's distributed gradient-boosted trees."""
