"""Machine learning counterparts of the rule-based reports: scoring, segmentation and forecasting.

Each model is trained only on data available before the period it is applied to.
"""
