"""End-to-end jobs that combine assays: the sample table and its variants, audits and reports."""
