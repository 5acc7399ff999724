"""Batch jobs. Each publishes its datasets as one release to an output folder and is rerun-safe."""
