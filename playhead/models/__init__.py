"""Machine learning and statistical models for samples, sessions and poll outcomes."""
