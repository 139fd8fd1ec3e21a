"""Structured Streaming jobs. Each reads a table folder as a file stream,
processes micro-batches with ``foreachBatch`` into versioned tables (one
version per batch id, so a replayed batch rewrites the same version) and keeps
its progress in a checkpoint folder, so a restart resumes without loss or
double counting."""
