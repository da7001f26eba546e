"""DataFrame operators: cleaning, quality, panels, series, ranking,
comparisons, combination mix and the drop-risk model.

Operators are lazy. A small aggregate read by several branches of a plan
(month x member sums, the payer panel and its features) is persisted, so the
feed isn't scanned once for each branch.
"""
