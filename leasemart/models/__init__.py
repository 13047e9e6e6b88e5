"""Prediction and clustering models trained on CRM data with Spark MLlib.

Each job publishes its evaluation metrics or summaries as tables in `output_dir`, along with any trained model.
"""
