"""Warehouse models as lazy DataFrame transformations: cleaning, star schema, loan mart and ML datasets."""
