"""pulsewire: measure opinion in social-media posts with Spark.

The package ingests JSON post envelopes, selects posts by tracking rules,
cleans and scores their text against a sentiment lexicon, stores the scored
posts, and analyses the stored collection: label counts, polarity
distributions, summary statistics, timelines and word frequencies.

Every operator is a plain ``Column -> Column`` or ``DataFrame -> DataFrame``
function built on Spark's public DataFrame API, so the same code serves
batch tables and Structured Streaming alike.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
