"""DataFrame-in, DataFrame-out operators of the classifier and its reports."""
