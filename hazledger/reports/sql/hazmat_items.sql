-- Every item with a hazard declaration.
SELECT DISTINCT sprid AS SprID FROM hazmat_classification
