"""Preparation of text corpora for training language models: filtering, de-duplication,
decontamination, mixing and formatting as Spark jobs."""
