"""Jobs that span all subject areas."""
