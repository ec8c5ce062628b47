"""Pipeline jobs that read stored inputs, chain operators and models, and write layers, models and reports."""
