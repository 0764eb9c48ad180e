"""Credit histories aggregated to loan and applicant level."""
