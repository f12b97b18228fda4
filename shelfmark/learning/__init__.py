"""Machine learning models trained on the library's historical data.

Each model is trained only on data available before a cutoff date, saved to a store, and evaluated on
later data against a simple baseline that it must outperform.
"""
