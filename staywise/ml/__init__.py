"""Feature transformers, classifiers, clustering and evaluation metrics, all parameterised by column name."""
