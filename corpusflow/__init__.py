"""corpusflow: text analytics as Spark DataFrame jobs.

The library cleans and profiles document collections, builds n-gram,
bag-of-words and TF-IDF features, trains and applies sentiment classifiers,
word embeddings and topic models, extracts and reshapes annotations into
tables and graphs, and computes facet counts in batch or over a stream.

Sub-packages:

* ``functions``  Column -> Column text functions and constant word lists.
* ``sources``    readers and writers for the tables and file formats.
* ``operators``  DataFrame -> DataFrame operators (vocabularies, reshaping, ...).
* ``plans``      end-to-end jobs over a folder of input tables.
* ``streaming``  the same jobs run continuously with Structured Streaming.
"""

__version__ = "0.1.0"
