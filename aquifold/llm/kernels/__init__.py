"""Task-local kernels that process bounded batches of texts, vectors or counts."""
