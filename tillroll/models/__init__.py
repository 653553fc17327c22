"""Statistical models. Predictive models are trained only on data from before the target year."""
