"""DataFrame operators: ingest, rollup, reports, sketches, model, store and requests."""
