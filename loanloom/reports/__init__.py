"""Portfolio reports over the star schema and the mart.

Unless a report states otherwise, rows are not deduplicated and null grouping keys form their own group.
"""
