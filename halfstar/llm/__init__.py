"""Text preprocessing for language model training.

``quality``     document scoring and filtering with quadratic discriminant analysis
``jaccard``     near-duplicate document detection using word shingles
``substrings``  deduplication of repeated passages
``mixing``      source sampling to target weights
``tokens``      token counting
``packing``     token packing into fixed-length sequences
``pages``       main text extraction from web pages
``chat``        conversation reconstruction from event logs, and chat templating
``neighbors``   maximum inner product search over embeddings
``forest``      near-duplicate embedding detection
``queries``     the operators above, applied to a directory of Parquet tables

``kernels`` contains task-local computations, and ``common`` contains Spark utilities shared across
operators. Nothing else in the library depends on this package.
"""
