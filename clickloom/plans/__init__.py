"""Multi-step jobs. Each checkpoints its progress to a directory and can resume after an interruption."""
