"""DataFrame operators: audits, label statistics, cleaning, sampling, tuning and evaluation."""
