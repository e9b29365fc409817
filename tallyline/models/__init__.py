"""Sentiment model weights, versioned model storage and distributed training."""
