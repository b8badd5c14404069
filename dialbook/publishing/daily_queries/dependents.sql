-- Every dependent, as stored.
SELECT * FROM DEPENDENTES
