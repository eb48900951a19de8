"""Transformations that derive the cleaned (silver) and star schema (gold) layers from the raw (bronze) layer."""
