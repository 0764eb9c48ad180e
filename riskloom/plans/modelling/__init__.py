"""Credit default models: end-to-end pipelines and experiments on application data only."""
