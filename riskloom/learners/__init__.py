"""Binary classifiers, with validation, feature selection, tuning and stacking on top of them."""
