"""DataFrame -> DataFrame operators of the mastery reports, masking and checks."""
