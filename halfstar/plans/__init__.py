"""Batch jobs. Each commits its tables to an output directory read by ``sources.store.Store``."""
