"""Table operators: indicators, labels, folds, evaluation, feature selection and models."""
