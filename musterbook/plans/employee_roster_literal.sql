SELECT * FROM literal_roster
