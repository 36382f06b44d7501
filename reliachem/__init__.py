"""Spark-native classification and reliability engine for labelled chemical tables.

The package profiles and cleans substance tables, derives graph descriptors and
fingerprints from atom and bond tables, builds repeatable stratified splits,
scores tuned multiclass models, grades each prediction by its applicability
domain and ranks features by importance.  Everything is expressed as DataFrame
jobs so the same code runs on a laptop and on a large cluster.

Layout:
    sources/    reading and writing tables, bundles, result stores, workbooks
    functions/  column expressions (cleaning, probabilities, text)
    operators/  DataFrame -> DataFrame building blocks (splits, metrics, kNN, ...)
    plans/      end-to-end jobs over the project tables, one per query
    streaming/  incremental jobs over arriving service responses
"""

__version__ = "0.1.0"
