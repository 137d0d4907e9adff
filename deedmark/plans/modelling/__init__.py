"""Price model selection, one-time test evaluation and production deployment."""
