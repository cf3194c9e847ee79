"""Top-k maximum inner product search without materializing all subject-target pairs."""
