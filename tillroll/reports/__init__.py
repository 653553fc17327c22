"""Reports on sales, quotas, products, returns and shipping.

Reports take `lines` from tillroll.plans.lines.order_lines, or `published` from published_lines
when they must reconcile with the published totals. Unless documented otherwise, strings are
compared exactly, null keys form their own groups, and sums ignore nulls.
"""
