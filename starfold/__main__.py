from starfold.cli import main

main()
