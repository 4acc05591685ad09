"""NumPy kernels that run within a single task, on a block whose size is bounded by the calling operator.

Point arrays have shape (num_dims, num_points).
"""
