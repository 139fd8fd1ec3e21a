"""fusionframe: Spark DataFrame operators for multimodal dialogue classification.

The package turns exported transcript lines, a clip catalogue, stored feature
vectors, model checkpoints and logged training logits into clean tables,
training examples, a trained fusion classifier, scores and evaluation reports.

Layout:

- ``functions``: column expressions (key rules, label and time parsing,
  vector checks, logit arithmetic). Pure JVM-side expressions.
- ``sources``: readers and writers (parquet tables, metadata CSV, media files,
  feature store, checkpoints, predictions CSV).
- ``operators``: DataFrame-to-DataFrame operators (cleaning, media resolution,
  example assembly, splitting, batching, scoring, metrics, training, signal
  processing, encoders).
- ``plans``: whole jobs that read named tables from a data folder and return
  the result DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and metric jobs.
"""

DIMS = {"text": 768, "audio": 64, "visual": 512}
"""Vector width per modality, as stored in the feature store."""

MODALITIES = ("text", "audio", "visual")

CLASS_NAMES = {0: "Not Sarcastic", 1: "Sarcastic"}
"""Display names of the two classes."""
