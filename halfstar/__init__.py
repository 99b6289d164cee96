"""Rating analytics and rating prediction on Apache Spark.

``functions``  column expressions
``sources``    readers, scratch tables and versioned outputs
``operators``  DataFrame transformations: joins, profiling, ranking and splits
``models``     rating models, hyperparameter tuning and evaluation
``plans``      end-to-end batch jobs
``streaming``  streaming jobs over incoming files and events
``queries``    predefined analyses over a directory of Parquet tables
"""

__version__ = "0.2.0"
